"""Machine learning models trained on past seasons and on the export's text fields."""
