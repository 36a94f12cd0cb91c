-- Groups the relation occurrences. Near words have a deletion in common, or one is a deletion of the other.
WITH RECURSIVE words AS (SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
deletions AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
),
shorter AS (SELECT word, rest FROM deletions WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS neighbour FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shorter
    UNION SELECT rest, word FROM shorter
),
best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n, first(neighbour ORDER BY n DESC, neighbour) AS best_word
    FROM near JOIN words ON words.word = neighbour
    GROUP BY near.word
),
forms AS (
    SELECT word, if(best_n >= 2 * n, best_word, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
walks AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL
    SELECT walks.word, forms.word, forms.form FROM walks JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN walks USING (word) WHERE onward IS NULL
