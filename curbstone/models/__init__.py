"""Models for predicting a ticket's county and clustering streets."""
