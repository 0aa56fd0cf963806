"""Machine learning models: item embeddings, session encoders, matrix factorization and rankers."""
