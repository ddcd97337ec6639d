"""Daily pipeline that determines which reserve pilots can be assigned standby the next day.

``AvailabilityPlan`` in ``plan`` composes the stages. Every stage includes ``run_date`` in its keys,
so a single plan processes any number of run dates with one scan of each source.
"""
