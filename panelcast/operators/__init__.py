"""DataFrame -> DataFrame operators on panel time series."""
