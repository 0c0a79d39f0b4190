"""Text, vector and web-page operators that prepare language-model training data."""
