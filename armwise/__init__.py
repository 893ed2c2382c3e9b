"""armwise: who benefits from a treatment in a two-arm experiment, as Spark jobs.

The package scores questionnaires, derives longitudinal outcomes from repeated
visits, prunes collinear features, cross-validates learners, measures
discrimination and calibration, explains predictions, estimates each subject's
advantage under one arm over the other, and evaluates few-shot text
classifiers.  All row-level work is expressed with the DataFrame API so that
Catalyst plans it; only bounded summaries (p x p moment matrices, model
parameters, vocabularies) ever reach the Spark driver.

Layout:
    sources    reading and writing tables and files
    functions  column expressions (hashing, label coercion, reply parsing, ...)
    operators  DataFrame -> DataFrame operators grouped by domain
    plans      whole jobs that read a folder of tables and compose operators
    streaming  incremental ingestion of questionnaire answers
"""

__version__ = "0.1.0"
