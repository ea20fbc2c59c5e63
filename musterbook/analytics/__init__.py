"""DataFrame functions that give coordinators analytics beyond the standard reports.

Unless documented otherwise, ``signups`` is the output of ``prepare_signups`` and ``catalog`` is
the output of ``prepare_catalog``.
"""
