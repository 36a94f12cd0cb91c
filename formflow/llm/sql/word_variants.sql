WITH occurrences AS {{word_occurrences}}
SELECT * FROM {{variant_groups}}
