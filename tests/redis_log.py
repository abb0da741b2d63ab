"""A stand-in for a Redis client: it writes commands to files of a folder, and ``contents`` plays them back."""

import glob
import json
import os
import time


class RedisLog:
    """Takes the commands that the library sends, from any process; ``fail_after`` of them, it breaks down."""

    def __init__(self, folder, fail_after=None):
        self.folder, self.left = folder, fail_after

    def _log(self, *command):
        if self.left is not None:
            self.left -= 1
            if self.left < 0:
                raise ConnectionError("made up for the test")
        with open(os.path.join(self.folder, f"commands-{os.getpid()}.jsonl"), "a") as f:
            f.write(json.dumps([time.time_ns(), *command]) + "\n")

    def __getattr__(self, name):
        return lambda *args: self._log(name, *args)

    def llen(self, key):
        return len(contents(self.folder).get(key, []))

    def pipeline(self, transaction):
        return self

    def execute(self):
        pass


def contents(folder):
    """What a server would hold after all commands, in order of time."""
    lines = [json.loads(line) for path in glob.glob(f"{folder}/commands-*.jsonl") for line in open(path)]
    data = {}
    for _, command, key, *args in sorted(lines, key=lambda x: x[0]):
        if command == "hset":
            data.setdefault(key, {})[args[0]] = args[1]
        elif command == "hdel":
            data.get(key, {}).pop(args[0], None)
        elif command == "sadd":
            data.setdefault(key, set()).add(args[0])
        elif command == "srem":
            data.get(key, set()).discard(args[0])
        elif command == "set":
            data[key] = args[0]
        elif command == "delete":
            data.pop(key, None)
        elif command == "lpush":
            data[key] = args[::-1] + data.get(key, [])
        elif command == "ltrim":
            data[key] = data[key][args[0] :]
        elif command == "lset":
            data[key][args[0]] = args[1]
        else:
            raise ValueError(command)
    return {key: value for key, value in data.items() if value}
