lambda text: CASE
    WHEN regexp_full_match(text, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
    THEN try_cast(text AS DOUBLE)
END
