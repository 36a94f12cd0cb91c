"""Data quality checks that detect silent errors caused by loading from fixed cell positions."""
