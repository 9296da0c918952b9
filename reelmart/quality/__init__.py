"""Data quality audits of the inputs and checks of the built warehouse."""
