from magnetide.cli import main

main()
