"""Reports on the institution's publication output, journals, publishers and source coverage."""
