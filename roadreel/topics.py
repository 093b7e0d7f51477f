"""Topics, sensor kinds and sensor fields used in recordings."""

# Topics that the test vehicles publish. Each camera has a raw and a compressed topic.
CAMERA_TOPICS = {
    "left": ("/left_camera/image_color", "/left_camera/image_color/compressed"),
    "center": ("/center_camera/image_color", "/center_camera/image_color/compressed"),
    "right": ("/right_camera/image_color", "/right_camera/image_color/compressed"),
}
OLD_GPS_TOPIC = "/vehicle/gps/fix"
NEW_GPS_TOPIC = "/fix"
TOPICS_BY_KIND = {
    "camera": CAMERA_TOPICS["left"] + CAMERA_TOPICS["center"] + CAMERA_TOPICS["right"],
    "steering": ("/vehicle/steering_report",),
    "gps": (OLD_GPS_TOPIC, NEW_GPS_TOPIC),
    "imu": ("/vehicle/imu/data_raw",),
    "gear": ("/vehicle/gear_report",),
    "throttle": ("/vehicle/throttle_report",),
    "brake": ("/vehicle/brake_report",),
    "wheel_speed": ("/vehicle/wheel_speed_report",),
}

# Maps the columns of each sensor's flat table to their source message fields.
SENSOR_FIELDS = {
    "steering": {
        "angle": "steering_wheel_angle",
        "torque": "steering_wheel_torque",
        "speed": "speed",
    },
    "gps": {
        "status": "status.status",
        "service": "status.service",
        "lat": "latitude",
        "long": "longitude",
        "alt": "altitude",
    },
    "imu": {
        "ax": "linear_acceleration.x",
        "ay": "linear_acceleration.y",
        "az": "linear_acceleration.z",
    },
    "gear": {"gear_state": "state.gear", "gear_cmd": "cmd.gear"},
    "throttle": {"throttle_input": "pedal_input"},
    "brake": {"brake_input": "pedal_input"},
}

# Drives with a file matching this pattern were recorded with the left and center cameras swapped.
MISWIRED_FILES = "2016-10-25*.bag"
SWAPPED_TOPICS = {
    "/left_camera/image_color": "/center_camera/image_color",
    "/left_camera/image_color/compressed": "/center_camera/image_color/compressed",
    "/center_camera/image_color": "/left_camera/image_color",
    "/center_camera/image_color/compressed": "/left_camera/image_color/compressed",
}
SWAPPED_FRAME_IDS = {"left_camera": "center_camera", "center_camera": "left_camera"}


def get_topics(*kinds: str) -> tuple[str, ...]:
    """Return all topics for the given sensor kinds."""
    return tuple(topic for kind in kinds for topic in TOPICS_BY_KIND[kind])


KNOWN_TOPICS = get_topics(*TOPICS_BY_KIND)
KIND_BY_TOPIC = {
    topic: kind for kind, topics in TOPICS_BY_KIND.items() for topic in topics
}
SIDE_BY_TOPIC = {
    topic: side for side, topics in CAMERA_TOPICS.items() for topic in topics
}
