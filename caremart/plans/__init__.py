"""Clinic plans: the reusable operators bound to patients, appointments and
treatments, the stored star schema, and the batch run that ties them together."""
