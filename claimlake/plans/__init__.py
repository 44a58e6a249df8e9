"""Jobs with side effects: stage files, published tables and end-to-end refreshes."""
