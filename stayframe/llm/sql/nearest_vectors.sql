WITH vectors AS (
    SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS whole
    FROM embeddings
    WHERE len([1 FOR component IN embedding IF isfinite(component)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, found.vec_id, list_dot_product(query.whole, found.whole) AS score
    FROM vectors AS query JOIN vectors AS found ON found.vec_id != query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 20
