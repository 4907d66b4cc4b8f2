"""Brute-force DuckDB SQL implementation of the vector job, used as a reference in tests."""

VECTOR_KNN_WEIGHTED = """
WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
voters AS (
    SELECT a.vec_id, b.label AS choice, round(list_sum([abs(x[1] - x[2]) FOR x IN list_zip(a.point, b.point)]), 9) AS d
    FROM vectors a, vectors b WHERE a.vec_id != b.vec_id
    QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY d, b.vec_id) <= 9),
tallies AS (
    SELECT vec_id, choice, sum(weight) AS total, total / sum(total) OVER (PARTITION BY vec_id) AS share
    FROM (SELECT *, if(min(d) OVER (PARTITION BY vec_id) = 0, (d = 0)::DOUBLE, 1 / d) AS weight FROM voters)
    GROUP BY vec_id, choice QUALIFY total >= max(total) OVER (PARTITION BY vec_id) - 1e-9)
SELECT vec_id, label, min(choice) AS prediction, arg_min(share, choice) AS vote_share
FROM vectors LEFT JOIN tallies USING (vec_id) GROUP BY vec_id, label"""
