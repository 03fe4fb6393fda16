"""Low-cost estimates over a large log, using sketches, histograms and sampling."""
