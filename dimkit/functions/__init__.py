"""Column expressions shared by the operators: validity stamps and change tests."""
