"""Machine learning models: purchase amount, conversion, return, segmentation, user preferences and embeddings."""
