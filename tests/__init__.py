"""Test suite for partflow. Set the TEST_DATA_DIR environment variable to the datasets folder."""
