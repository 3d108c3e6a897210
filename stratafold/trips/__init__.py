"""Business rules of the taxi study, implemented as transformations of trip DataFrames."""
