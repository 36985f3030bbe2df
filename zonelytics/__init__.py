"""zonelytics: zone-level analytics of mobile-network activity and air quality on Spark.

The library classifies city grid cells as work or residential zones from
time-windowed telecom activity, totals air-quality readings per sensor,
assigns sensors to buffered grid cells with a tiled spatial join, and
publishes rankings of the most polluted, cleanest and undefined zones.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built on Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole job.
"""

__version__ = "0.1.0"
