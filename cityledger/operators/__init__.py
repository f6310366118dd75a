"""Relational building blocks: joins that stay cheap on hot keys, neighbouring rows within a key,
top-k and extrema with deterministic ties."""
