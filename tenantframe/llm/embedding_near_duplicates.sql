-- Holds where ids are unique and all vectors are equally long and finite.
WITH RECURSIVE links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM embeddings a JOIN embeddings b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9
), reachable (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reachable r
GROUP BY vec_id
