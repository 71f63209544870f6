"""Data quality jobs that report source issues and the data a load would lose because of them."""
