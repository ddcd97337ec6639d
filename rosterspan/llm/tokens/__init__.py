"""Token counting, encoding and decoding with byte-level BPE vocabularies loaded from files."""
