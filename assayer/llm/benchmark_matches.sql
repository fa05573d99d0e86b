WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT FALSE AS is_item, doc_id AS id, text FROM documents
            UNION ALL
            SELECT TRUE, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), lengths AS (
    SELECT id, sum(tf) AS n FROM terms WHERE NOT is_item GROUP BY id
), corpus AS (
    SELECT count(*) AS docs, sum(n) AS total FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms, corpus WHERE NOT is_item GROUP BY term, docs
), impacts AS (
    SELECT id AS doc_id, term,
        w * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * docs // total))) AS impact
    FROM terms JOIN lengths USING (id) JOIN weights USING (term), corpus
    WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
