"""Text, page and vector operators for preparing training corpora."""
