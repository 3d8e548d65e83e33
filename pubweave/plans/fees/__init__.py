"""Jobs for publishers' open access fee reports, a third and noisier data source."""
