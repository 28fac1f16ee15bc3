"""Models trained on the data lake: delivery, categories, segments, recommendations and demand."""
