"""Column expressions shared by the operators: text cleaning, role rules, scores."""
