"""DataFrame -> DataFrame steps. Stateless ones work on batch and streaming frames alike."""
