"""Jobs that stage and clean raw source data before the warehouse load."""
