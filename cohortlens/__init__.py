"""cohortlens: longitudinal patient-record analytics on Spark.

Raw lab, event and target deliveries become one visit table; the visit table
is profiled, split by patient, scored by deployed linear scorers or trained
networks, and explained for the whole cohort.  Every job is a Spark
DataFrame plan: lazy, partitioned by patient where a patient's history is
needed, and free of driver-side loops over data.
"""

__version__ = "0.1.0"
