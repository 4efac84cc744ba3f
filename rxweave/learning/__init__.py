"""Models learned from the graph: embeddings, predictions, recommendations and clusters."""
