"""Jobs that prepare language-model training data: filters, near-duplicate
groups, scans and packing over a table of documents or embeddings."""
