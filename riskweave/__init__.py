"""riskweave: risk features from identity and phone event histories, built on Spark.

The library turns a table of credit applications and the event histories gathered
for identity numbers and phone numbers into point-in-time features:

* burst-free event histories (repeated actions within five hours removed),
* activity signatures: capped distinct counts of phones, identity numbers,
  devices, e-mails and QQ numbers seen in the two years before an application,
* the phones most often linked to an applicant, and the identity-phone edge list
  built from them, with the signatures of each node's neighbours,
* readable reasons decoded from weighted feature tokens.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
