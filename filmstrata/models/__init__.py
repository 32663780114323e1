"""Rating prediction and personalized recommendations."""
