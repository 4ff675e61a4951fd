"""adlens: ad-exchange log analytics and audience profiling on Spark.

The package turns raw comma-separated ad logs into a typed fact table and
builds reports, tags, geo enrichment, point-of-interest statistics and
identity-resolved audience profiles from it.  Every operator is a function
from DataFrames to DataFrames built from Spark SQL expressions; input and
output live at the edges (``sources``), and ``plans`` wires whole jobs
together from table folders.
"""

# Stored outputs (lookup tables, stores, stream state) live under a folder
# named for this version, so a release that changes stored formats starts
# from fresh state instead of reading state written by an older release.
__version__ = "0.2.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
