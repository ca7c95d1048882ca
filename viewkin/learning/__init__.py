"""ML models that complement cosine similarity: latent factors, embeddings, customer segments and a reranker."""
