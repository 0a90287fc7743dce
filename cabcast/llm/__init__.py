"""Training-data operators: near-duplicates, search, scoring, sharding, mixing and packing of documents."""
