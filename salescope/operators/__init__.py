"""DataFrame -> DataFrame operators of the customer sales report and its data jobs."""
