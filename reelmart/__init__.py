"""A film, TV and watch-diary warehouse built with PySpark.

Raw catalogue dumps and diary exports are loaded into typed staging tables (``staging``), joined into
nine marts (``marts``), exported as search documents (``exports``) and queried (``reports``).
``plans.refresh.refresh`` runs the full pipeline.
"""
