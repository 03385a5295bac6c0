, v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
s AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
    FROM v a JOIN v b ON a.vec_id <> b.vec_id
    WHERE list_dot_product(a.e, a.e) > 0 AND list_dot_product(b.e, b.e) > 0
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id) AS rank FROM s
) WHERE rank <= 5
