"""Training-data operators over tables of documents, vectors and web pages."""
