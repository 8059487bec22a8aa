-- Whole years, toward zero, from the column `since` to the column `until`.
CAST(trunc((date_diff('month', since, until)
            + CASE WHEN since::DATE = last_day(since) AND until::DATE = last_day(until) THEN 0
                   ELSE (day(until) - day(since)) / 31 END) / 12) AS BIGINT)
