"""Jobs over a tables folder, each returning a DataFrame, plus the table writes they need."""
