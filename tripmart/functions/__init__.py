"""Small, pure helper functions that build column expressions."""
