WITH labelled_vectors AS (SELECT vec_id, embedding, label FROM embeddings)
SELECT * FROM {{ranked_negatives}}
