"""The rating model: training, evaluation, vector search and recommendations."""
