"""Machine learning models trained on earlier dates and applied to later ones."""
