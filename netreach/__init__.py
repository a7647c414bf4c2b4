"""netreach: Spark jobs for studying Internet access, performance and inequality.

The library is a set of DataFrame -> DataFrame operators plus study jobs that
read a folder of Parquet tables and build analysis tables from them:

* ``plans.availability`` - provider filings rolled up to census tracts.
* ``plans.adoption`` - tract demographics, adoption models and correlations.
* ``plans.panel`` - measurement-panel speed and usage by tract income class.
* ``plans.ipgeo`` - IP address attribution to registry blocks and brands,
  geolocation error and subnet compactness.
* ``plans.survey`` / ``plans.microdata`` - weighted survey estimates.
* ``plans.wifi`` - wardrive sightings, access-point positions and densities.
* ``plans.calls`` - call quality against shaped network conditions.
* ``plans.spatial`` - tract shapes, overlaps, clipping and histograms.
* ``plans.localizer`` - linear position estimates from landmark distances.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

from netreach.operators.kernels import ship_by_value as _ship

_ship()
