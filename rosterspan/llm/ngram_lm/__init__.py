"""A word-level trigram language model, stored as sharded Elias-Fano tries that tasks memory-map."""
