"""DataFrame -> DataFrame operators of the patient-flow model."""
