"""Ready-made reports. Each takes a session and the folder that holds the input tables.

Where SQL can state a report's result, ``sql/`` holds that statement under the report's name.
"""
