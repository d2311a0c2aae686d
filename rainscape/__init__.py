"""rainscape: Spark jobs for archives of gridded radar rain-rate scans.

The library turns daily scan archives into clean Spark tables (one frame row
per 2.5-minute step, sparse pixel rows per scan), and runs object analytics
over all frames at once: thresholding, connected rain areas, ranking, tiles,
fixed-size patches and patch statistics.

Layout:
    functions/  column expressions (scan names, headers, codes, coordinates)
    sources/    readers of the raw tables and archive listings
    operators/  DataFrame operators (time axis, labelling, patches)
    plans/      end-to-end jobs composed from the operators
    sinks/      partitioned Parquet stores
    streaming/  the Structured Streaming form of the frame build
"""

__version__ = "0.1.0"
