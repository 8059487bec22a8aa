-- The check character of the column `number`, if that is positive.
CASE WHEN number > 0 THEN
    ['1', '2', '3', '4', '5', '6', '7', '8', '9', 'K', '0'][
        (11 - list_sum([reverse(number::VARCHAR)[i]::INTEGER * (2 + (i - 1) % 6)
                        FOR i IN range(1, length(number::VARCHAR) + 1)]) % 11)::INTEGER]
END
