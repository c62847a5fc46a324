"""Price correlation analysis and price prediction for house sales."""
