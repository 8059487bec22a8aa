-- The column `last_due` moved by `step` months; a month end stays one.
CASE WHEN last_due::DATE = last_day(last_due)
     THEN last_day(last_due + to_months(step::INTEGER)) + last_due::TIME
     ELSE last_due + to_months(step::INTEGER) END
