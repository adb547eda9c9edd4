"""careweave: Spark-native preparation, modelling and care-plan recommendation.

The package turns raw clinical extracts (patients, symptom observations, care
plans, conditions) into a linked record table, encodes it as features, trains
classifiers on Spark and recommends care plans for tables of new cases.

Layout:
    sources    reading raw tables, writing and reading record/feature tables,
               saving models with their metadata
    functions  Column -> Column helpers (text cleaning, symptom parsing, scores)
    operators  DataFrame -> DataFrame operators (records, profiling, features,
               sampling, recommendation, metrics)
    models     distributed trainers (gradient pass, networks, SVMs, forest)
    plans      end-to-end jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming  incremental record maintenance and care-plan upserts
"""

__version__ = "0.1.0"
