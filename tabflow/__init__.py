"""tabflow: Spark-native feature engineering and classification for two workflows.

* Conversion: an ad-impression log becomes a 29-feature training table
  (cleaning, activity counts, point-in-time purchase history, list matching,
  per-item buyer encodings), a boosted-tree model is fitted with Spark MLlib
  and new impressions get a purchase probability.
* Diagnosis: labelled patient records are pruned to frequent classes,
  balanced by oversampling, split reproducibly and used to train a random
  forest that names a diagnosis for new records.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
