"""Built-in column expressions shared by the readers and operators."""
