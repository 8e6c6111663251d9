"""Direction model: train on indicator rows with a time split, save, score."""

from marketlens.modeling.direction import predict_next_day, train_direction_model

__all__ = ["predict_next_day", "train_direction_model"]
