"""Models trained on the tables to impute missing values and run checks that static rules cannot."""
