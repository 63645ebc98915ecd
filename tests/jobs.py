"""Every job of the library by name, for tests that run them all."""

from driftkit.plans.catalog import jobs


def job(name: str):
    return jobs()[name]
