"""Plans built from the operators: the listing model, preprocessing, loads and reports."""
