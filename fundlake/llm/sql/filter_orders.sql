WITH RECURSIVE
masks AS (SELECT DISTINCT mask FROM {cells}),
-- Each level adds one unused filter to every prefix and tells what becomes of each mask
-- at that step. Its size depends on the filters alone, not on documents or sources.
steps(prefix, applied, step, mask, letter, bit) AS (
    SELECT '', 0, 0, mask, '', 0 FROM masks
    UNION ALL
    SELECT concat(prefix, substr('ABCDE', i + 1, 1)), applied | shiftleft(1, i), step + 1, mask, substr('ABCDE', i + 1, 1), shiftleft(1, i)
    FROM steps LATERAL VIEW explode(filter(sequence(0, 4), i -> applied & shiftleft(1, i) = 0)) AS i
),
outcomes AS (
    SELECT prefix, step, letter, mask,
        CAST(mask & applied = 0 AS INT) AS kept,
        CAST(mask & applied = bit AS INT) AS removed,
        CAST(mask & bit <> 0 AND mask & applied <> bit AS INT) AS redundant,
        CAST(mask = bit AS INT) AS alone
    FROM steps WHERE step > 0
),
totals AS (
    SELECT c.part, o.prefix, o.step, o.letter,
        sum(c.docs * o.kept) AS kept, sum(c.docs * o.removed) AS removed,
        sum(c.docs * o.redundant) AS redundant, sum(c.docs * o.alone) AS unique_fails,
        sum(c.good * o.removed) AS good_lost, sum(c.toxic * o.removed) AS toxic_lost
    FROM {cells} c JOIN outcomes o ON c.mask = o.mask
    GROUP BY c.part, o.prefix, o.step, o.letter
),
orders AS (
    SELECT prefix AS filter_order, explode(transform(sequence(1, 5), n -> left(prefix, n))) AS prefix
    FROM (SELECT DISTINCT prefix FROM steps WHERE step = 5)
)
SELECT t.part, r.filter_order, t.step, t.kept, t.removed, t.redundant, t.unique_fails, t.good_lost, t.toxic_lost,
    sum(t.removed) OVER (PARTITION BY t.part, t.letter) AS shapley
FROM totals t JOIN orders r ON t.prefix = r.prefix
